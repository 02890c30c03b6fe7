"""Frame and clip jobs: known answers on hand-built frames and agreement between routes."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from stallscope.operators import clips as C
from stallscope.operators import frames as V
from stallscope.operators import pixels as P
from stallscope.plans import videos
from stallscope.sources.container import encode
from stallscope.sources.tables import RAW_VIDEOS, read_table

ORANGE = (255, 128, 0)
W, H, INSET = 48, 40, 4


def made_up_frame(squares, outline=True, stray=None, seed=0):
    """A synthetic frame: dark noise, an orange outline INSET pixels in, grey squares (x, y, size, grey)."""
    rng = np.random.default_rng(seed)
    f = rng.integers(0, 25, size=(H, W, 3), dtype=np.uint8)
    if outline:
        x0, y0, x1, y1 = INSET, INSET, W - 1 - INSET, H - 1 - INSET
        f[y0, x0:x1 + 1] = ORANGE
        f[y1, x0:x1 + 1] = ORANGE
        f[y0:y1 + 1, x0] = ORANGE
        f[y0:y1 + 1, x1] = ORANGE
    for x, y, s, g in squares:
        f[y:y + s, x:x + s] = g
    if stray is not None:
        f[stray[1], stray[0]] = ORANGE
    return f


def videos_df(spark, clips: dict[str, list[np.ndarray]], fps100: int = 2000):
    t0 = dt.datetime(2026, 3, 2)
    rows = []
    for i, (name, frames) in enumerate(clips.items()):
        content = encode(frames, fps100)
        rows.append((f"landing/train/{name}", t0 + dt.timedelta(hours=i), len(content), content))
    return spark.createDataFrame(rows, RAW_VIDEOS)


def test_orange_test_matches_the_stated_colour():
    frame = np.array([[ORANGE, (0, 128, 255), (200, 200, 200)]], dtype=np.uint8)
    assert P.orange_mask(frame).tolist() == [[True, False, False]]


def test_region_area_rule():
    sq9 = np.zeros((20, 20), bool)
    sq9[5:14, 5:14] = True
    sq8 = np.zeros((20, 20), bool)
    sq8[5:13, 5:13] = True
    assert P.window_area(sq9) == 64.0
    assert P.window_area(sq8) == 49.0


def test_outline_and_regions_known_answer(spark):
    # Made-up frames: a kept 9 x 9 square, a dropped 8 x 8 square and a dim square below the level.
    squares = [(10, 10, 9, 200), (30, 12, 8, 200), (12, 24, 10, 80)]
    clips = {
        "1.mp4": [made_up_frame(squares, seed=s) for s in range(3)],
        "2.mp4": [made_up_frame(squares, outline=False)],
        "3.mp4": [made_up_frame(squares, stray=(25, 20))],
    }
    frames = V.decode_frames(V.probe(videos_df(spark, clips)))
    outlines = {(r.filename, r.frame_idx): r for r in V.detect_outlines(frames).collect()}
    box = (INSET - 2, INSET - 2, W - 1 - INSET + 2, H - 1 - INSET + 2)
    perimeter = 2 * (W - 2 * INSET) + 2 * (H - 2 * INSET) - 4
    for i in range(3):
        r = outlines[("1.mp4", i)]
        assert r.has_outline and r.n_orange == perimeter
        assert (r.xmin, r.ymin, r.xmax, r.ymax) == box
    assert not outlines[("2.mp4", 0)].has_outline and outlines[("2.mp4", 0)].xmin is None

    regions = V.vessel_regions(frames).collect()
    by_clip = {}
    for r in regions:
        by_clip.setdefault(r.filename, []).append(r)
    assert sorted(by_clip) == ["1.mp4"]  # no outline, or a stray orange pixel, gives no regions
    for r in by_clip["1.mp4"]:
        assert r.region_idx == 0 and r.area == 64.0
        assert (r.xmin, r.ymin, r.xmax, r.ymax) == (10 - box[0], 10 - box[1], 18 - box[0], 18 - box[1])


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_stacked_frames_equal_clips_read_from_videos(spark, request, tables):
    probed = V.probe(read_table(spark, request.getfixturevalue(tables), "raw_videos"))
    stacked = C.stack_frames(V.decode_frames(probed))
    direct = C.clips_from_videos(probed)
    assert rows_of(stacked) == rows_of(direct)


def test_leading_blank_adds_one_zero_frame(spark):
    frames = [made_up_frame([], seed=1), made_up_frame([], seed=2)]
    probed = V.probe(videos_df(spark, {"9.mp4": frames}))
    row = C.stack_frames(V.decode_frames(probed), leading_blank=True).first()
    assert row.shape == [3, H, W, 3]
    assert bytes(row.data) == bytes(H * W * 3) + frames[0].tobytes() + frames[1].tobytes()


def test_relayout_round_trip_and_layout(spark, odd):
    clips = C.clips_from_videos(V.probe(read_table(spark, odd, "raw_videos")))
    moved = C.relayout(clips)
    back = C.relayout(moved, C.inverse_order((3, 0, 1, 2)))
    assert rows_of(back) == rows_of(clips)
    one = moved.join(clips.select("filename", F.col("data").alias("orig"), F.col("shape").alias("s0")), "filename").first()
    t, h, w, c = one.s0
    orig = np.frombuffer(one.orig, np.uint8).reshape(t, h, w, c)
    assert one.shape == [c, t, h, w]
    assert np.array_equal(np.frombuffer(one.data, np.uint8).reshape(c, t, h, w), np.transpose(orig, (3, 0, 1, 2)))


def test_fused_mask_clips_equal_composed_steps(spark, odd):
    probed = V.probe(read_table(spark, odd, "raw_videos"))
    built = C.build_clips(probed, "mask").where(F.col("status") == "built").select("split", "filename", "shape", "data")
    frames = V.decode_frames(probed)
    bad = V.detect_outlines(frames).where(~F.col("has_outline")).select("split", "filename").distinct()
    masks = V.resize_images(V.segment_frames(V.crop_frames(frames)), C.MASK_SIZE)
    composed = C.stack_frames(masks.join(bad, ["split", "filename"], "left_anti"))
    assert rows_of(built) == rows_of(composed)
    rejected = C.build_clips(probed, "mask").where(F.col("reason") == "no_outline").select("split", "filename")
    assert rows_of(rejected) == rows_of(bad)


def test_fit_length_pads_and_truncates(spark):
    frames = [made_up_frame([], seed=s) for s in range(3)]
    clips = C.clips_from_videos(V.probe(videos_df(spark, {"5.mp4": frames})))
    longer = C.fit_length(clips, 5).first()
    assert longer.shape == [5, H, W, 3]
    assert bytes(longer.data) == b"".join(f.tobytes() for f in frames) + bytes(2 * H * W * 3)
    shorter = C.fit_length(clips, 2).first()
    assert bytes(shorter.data) == frames[0].tobytes() + frames[1].tobytes()


def test_resize_keeps_constant_images_constant():
    img = np.full((33, 45, 3), 77, np.uint8)
    assert np.all(P.resize_bilinear(img, 224, 224) == 77)
    assert np.all(P.resize_antialiased(img, 56, 56) == 77)


def test_colour_clip_uses_frame_zero_outline(spark):
    # Made-up clip: frame 0 has the outline, frame 1 lacks it; colour clips crop both with frame 0's.
    frames = [made_up_frame([(10, 10, 9, 200)], seed=3), made_up_frame([(12, 10, 9, 200)], outline=False, seed=4)]
    probed = V.probe(videos_df(spark, {"7.mp4": frames}))
    row = C.build_clips(probed, "colour", size=32).first()
    assert row.status == "built" and row.shape == [2, 32, 32, 3]
    o = P.find_outline(frames[0])
    expected = np.stack([P.resize_bilinear(P.crop_roi(f, o), 32, 32) for f in frames])
    assert bytes(row.data) == expected.tobytes()
    mask = C.build_clips(probed, "mask").first()
    assert mask.status == "rejected" and mask.reason == "no_outline"


def _brute_regions(frame: np.ndarray) -> list[tuple]:
    """Vessel regions of one frame by plain flood fills over Python lists (slow, independent)."""
    import colorsys
    from collections import deque

    h, w = frame.shape[:2]
    px = frame.tolist()

    def orange(r, g, b):
        hh, ss, vv = colorsys.rgb_to_hsv(b / 255.0, g / 255.0, r / 255.0)  # red and blue swapped
        hue = round(hh * 360.0 / 2.0) % 180
        return 100 <= hue <= 110 and 120 <= round(ss * 255.0) <= 255 and 150 <= round(vv * 255.0) <= 255

    lit = {(x, y) for y in range(h) for x in range(w) if orange(*px[y][x])}
    if not lit:
        return []
    wide = {(x + dx, y + dy) for x, y in lit for dx in range(-2, 3) for dy in range(-2, 3)
            if 0 <= x + dx < w and 0 <= y + dy < h}

    def components(cells, steps):
        seen, out = set(), []
        for start in sorted(cells, key=lambda c: (c[1], c[0])):
            if start in seen:
                continue
            comp, queue = [], deque([start])
            seen.add(start)
            while queue:
                cx, cy = queue.popleft()
                comp.append((cx, cy))
                for dx, dy in steps:
                    n = (cx + dx, cy + dy)
                    if n in cells and n not in seen:
                        seen.add(n)
                        queue.append(n)
            out.append(comp)
        return out

    eight = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if dx or dy]
    four = [(1, 0), (-1, 0), (0, 1), (0, -1)]
    if len(components(wide, eight)) != 1:
        return []
    outside = {(x, y) for y in range(h) for x in range(w)} - wide
    holes = [c for c in components(outside, four)
             if not any(x in (0, w - 1) or y in (0, h - 1) for x, y in c)]
    if not holes:
        return []
    interior = set().union(*holes)
    xmin, ymin = min(x for x, _ in wide), min(y for _, y in wide)
    xmax, ymax = max(x for x, _ in wide), max(y for _, y in wide)
    bright = set()
    for y in range(ymin, ymax):
        for x in range(xmin, xmax):
            if (x, y) in interior:
                r, g, b = px[y][x]
                if 0.299 * r + 0.587 * g + 0.114 * b > 90:
                    bright.add((x - xmin, y - ymin))
    out = []
    for comp in components(bright, eight):
        cells = set(comp)
        cx0, cy0 = min(x for x, _ in cells) - 1, min(y for _, y in cells) - 1
        cx1, cy1 = max(x for x, _ in cells) + 1, max(y for _, y in cells) + 1
        box = {(x, y) for y in range(cy0, cy1 + 1) for x in range(cx0, cx1 + 1)}
        for hole in components(box - cells, four):
            if not any(x in (cx0, cx1) or y in (cy0, cy1) for x, y in hole):
                cells |= set(hole)
        area = 0.0
        for x, y in {(x + dx, y + dy) for x, y in cells for dx in (-1, 0) for dy in (-1, 0)}:
            k = sum((x + a, y + b) in cells for a in (0, 1) for b in (0, 1))
            area += 1.0 if k == 4 else 0.5 if k == 3 else 0.0
        if area > 50:
            xs, ys = [x for x, _ in cells], [y for _, y in cells]
            out.append((min(xs), min(ys), max(xs), max(ys), area))
    out.sort(key=lambda r: (-r[4], r[1], r[0]))
    return [(i,) + r for i, r in enumerate(out)]


def test_vessel_regions_match_brute_force(spark, odd):
    frames = V.decode_frames(V.probe(read_table(spark, odd, "raw_videos")))
    got = {}
    for r in V.vessel_regions(frames).collect():
        got.setdefault((r.filename, r.frame_idx), []).append((r.region_idx, r.xmin, r.ymin, r.xmax, r.ymax, r.area))
    expected = {}
    for f in frames.collect():
        image = np.frombuffer(f.pixels, np.uint8).reshape(f.height, f.width, 3)
        rows = _brute_regions(image)
        if rows:
            expected[(f.filename, f.frame_idx)] = rows
    assert expected  # the table has frames with regions
    assert {k: sorted(v) for k, v in got.items()} == expected


def test_motion_profile_separates_still_and_moving_vessels(spark):
    # Made-up clips: one square that stays put, one that moves right a pixel per frame, one without squares.
    still = [made_up_frame([(10, 10, 10, 200)], seed=s) for s in range(4)]
    moving = [made_up_frame([(10 + s, 10, 10, 200)], seed=s) for s in range(4)]
    empty = [made_up_frame([], seed=s) for s in range(4)]
    probed = V.probe(videos_df(spark, {"21.mp4": still, "22.mp4": moving, "23.mp4": empty, "24.mp4": still[:1]}))
    rows = {r.filename: r for r in C.motion_profile(probed).collect()}
    assert rows["21.mp4"].motion == 0.0 and rows["21.mp4"].mask_pixels == 100.0
    assert rows["22.mp4"].motion == pytest.approx(20 / 110)  # one column leaves, one arrives, of 11 x 10
    assert rows["23.mp4"].motion is None and rows["23.mp4"].mask_pixels == 0.0
    assert rows["24.mp4"].motion is None


def test_colour80_inputs_are_fitted_channel_first_and_scaled(spark):
    from stallscope.plans.videos import model_inputs

    frames = [made_up_frame([(10, 10, 9, 200)], seed=s) for s in range(2)]
    clips = C.clips_from_videos(V.probe(videos_df(spark, {"31.mp4": frames, "32.mp4": frames[:1]})))
    labels = spark.createDataFrame([("31.mp4", 1), ("32.mp4", None)], "filename string, stalled int")
    rows = {r.filename: r for r in model_inputs(clips, labels, "colour80").collect()}
    one = rows["31.mp4"]
    assert one.shape == [3, 80, H, W] and one.target == [-1.0, 1.0] and rows["32.mp4"].target is None
    values = np.asarray(one.values, dtype=np.float32).reshape(3, 80, H, W)
    clip = np.stack(frames).astype(np.float32) / np.float32(255.0)
    assert np.array_equal(values[:, :2], np.transpose(clip, (3, 0, 1, 2)))
    assert not values[:, 2:].any()


def test_masks_in_several_sizes_equal_the_single_steps(spark, odd):
    frames = videos.decoded_frames(spark, odd)
    masks = V.segment_frames(V.crop_frames(frames))
    for name, size, smooth in (("big", 96, False), ("small", 24, True)):
        one = V.resize_images(masks, size, antialias=smooth)
        both = V.resized_masks(frames, {"big": (96, False), "small": (24, True)}).where(F.col("variant") == name)
        assert rows_of(both.drop("variant")) == rows_of(one)
