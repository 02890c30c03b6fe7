"""Per-frame pixel rules, in NumPy, called inside Arrow batch functions.

These are the small per-row helpers of the frame jobs: the orange-outline test, the
two-pixel widening, the region of interest, bright-region segmentation with filled
holes, region areas and bilinear resizing.  Frames are ``H x W x 3`` uint8 arrays in
stored (RGB) channel order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# Orange bounds, inclusive: hue in half-degrees, saturation and value on 0..255.
HUE_RANGE = (100, 110)
SAT_RANGE = (120, 255)
VAL_RANGE = (150, 255)
# Widening of the outline mask, in pixels, in both x and y (two 3 x 3 dilations).
WIDEN = 2
# Bright-region rules: grey strictly above the level, area strictly above the minimum.
GREY_LEVEL = 90
MIN_AREA = 50


def orange_mask(frame: np.ndarray) -> np.ndarray:
    """Pixels whose colour, read with red and blue swapped, is orange.

    HSV follows the 8-bit convention: value = max, saturation = 255 (max - min) / max,
    hue in half-degrees.  Stored (255, 128, 0) has hue 105.
    """
    r, g, b = frame[..., 2], frame[..., 1], frame[..., 0]  # red and blue swapped
    v = np.maximum(np.maximum(r, g), b)
    out = (v >= VAL_RANGE[0]) & (np.minimum(np.minimum(r, g), b) < v)
    # Hue and saturation are needed only where a pixel is bright and not grey.
    out[out] = _is_orange(*(x[out].astype(np.float64) for x in (r, g, b)))
    return out


def _is_orange(r: np.ndarray, g: np.ndarray, b: np.ndarray) -> np.ndarray:
    v = np.maximum(np.maximum(r, g), b)
    d = v - np.minimum(np.minimum(r, g), b)
    with np.errstate(divide="ignore", invalid="ignore"):
        s = np.where(v > 0, 255.0 * d / v, 0.0)
        dd = np.where(d > 0, d, 1.0)
        h = np.where(v == r, 60.0 * (g - b) / dd, np.where(v == g, 120.0 + 60.0 * (b - r) / dd, 240.0 + 60.0 * (r - g) / dd))
    h = np.where(d > 0, h, 0.0)
    h = np.where(h < 0, h + 360.0, h)
    hue = np.rint(h / 2.0) % 180
    sat = np.rint(s)
    return (
        (hue >= HUE_RANGE[0]) & (hue <= HUE_RANGE[1])
        & (sat >= SAT_RANGE[0]) & (sat <= SAT_RANGE[1])
        & (v >= VAL_RANGE[0]) & (v <= VAL_RANGE[1])
    )


def widen(mask: np.ndarray, radius: int = WIDEN) -> np.ndarray:
    """Every pixel within ``radius`` pixels, in x and y, of a set pixel."""
    out = mask.copy()
    for step in range(1, radius + 1):
        out[step:] |= mask[:-step]
        out[:-step] |= mask[step:]
    tall = out.copy()
    for step in range(1, radius + 1):
        out[:, step:] |= tall[:, :-step]
        out[:, :-step] |= tall[:, step:]
    return out


def label(mask: np.ndarray, connectivity: int = 8) -> tuple[np.ndarray, int]:
    """Connected components of ``mask``: labels 1..n (0 is background) and n.

    Minimum-index propagation with pointer jumping, vectorised over the frame.
    """
    h, w = mask.shape
    if not mask.any():
        return np.zeros((h, w), dtype=np.int32), 0
    big = h * w
    lab = np.where(mask, np.arange(big).reshape(h, w), big)
    fg, outside = np.flatnonzero(mask), ~mask
    while True:
        m = lab.copy()
        np.minimum(m[1:], lab[:-1], out=m[1:])
        np.minimum(m[:-1], lab[1:], out=m[:-1])
        # The corners of a pixel are the sides of the pixels above and below it.
        side = m.copy() if connectivity == 8 else lab
        np.minimum(m[:, 1:], side[:, :-1], out=m[:, 1:])
        np.minimum(m[:, :-1], side[:, 1:], out=m[:, :-1])
        m[outside] = big
        flat = m.reshape(-1)
        for _ in range(4):
            flat[fg] = flat[flat[fg]]
        if np.array_equal(m, lab):
            break
        lab = m
    roots, inverse = np.unique(lab[mask], return_inverse=True)
    out = np.zeros((h, w), dtype=np.int32)
    out[mask] = inverse.reshape(-1) + 1
    return out, len(roots)


def enclosed(mask: np.ndarray) -> tuple[np.ndarray, int]:
    """Components of the pixels outside ``mask`` that do not reach the frame border."""
    lab, n = label(~mask, connectivity=4)
    border = np.unique(np.concatenate([lab[0], lab[-1], lab[:, 0], lab[:, -1]]))
    inside = np.ones(n + 1, dtype=bool)
    inside[border] = False
    inside[0] = False
    keep = inside[lab]
    return np.where(keep, lab, 0), int(inside.sum())


@dataclass
class Outline:
    """The outline of one frame: orange pixels, widened mask, box and interior."""

    n_orange: int
    widened: np.ndarray
    box: tuple[int, int, int, int] | None  # xmin, ymin, xmax, ymax (inclusive)
    interior: np.ndarray | None  # boolean mask of the region inside the outline


def find_outline(frame: np.ndarray, with_interior: bool = True) -> Outline:
    """Orange outline, its two-pixel widening, bounding box and interior region.

    The interior is everything that the widened mask encloses; there is none unless
    the widened mask is one 8-connected piece enclosing at least one pixel.  With
    ``with_interior`` false only the mask and box are computed.
    """
    return outline_of(orange_mask(frame), with_interior)


def outlines(frames: Iterable[np.ndarray]) -> Iterator[Outline]:
    """The outline of each frame; neighbours with the same orange pixels share one."""
    last, outline = None, None
    for frame in frames:
        orange = orange_mask(frame)
        if last is None or not np.array_equal(orange, last):
            last, outline = orange, outline_of(orange)
        yield outline


def outline_of(orange: np.ndarray, with_interior: bool = True) -> Outline:
    """The outline that the ``orange`` pixels draw."""
    n_orange = int(orange.sum())
    if n_orange == 0:
        return Outline(0, orange, None, None)
    wide = widen(orange)
    ys, xs = np.nonzero(wide)
    box = (int(xs.min()), int(ys.min()), int(xs.max()), int(ys.max()))
    if not with_interior:
        return Outline(n_orange, wide, box, None)
    _, pieces = label(wide, 8)
    interior = None
    if pieces == 1:
        holes, n = enclosed(wide)
        if n:
            interior = holes > 0
    return Outline(n_orange, wide, box, interior)


def crop_roi(frame: np.ndarray, outline: Outline) -> np.ndarray:
    """Blank the outline and everything outside its interior, then crop to the box.

    The crop is half-open: x in [xmin, xmax), y in [ymin, ymax).  Without an interior
    the crop is all black.
    """
    if outline.box is None:
        return np.zeros((0, 0, frame.shape[2]), dtype=np.uint8)
    xmin, ymin, xmax, ymax = outline.box
    keep = outline.interior if outline.interior is not None else np.zeros(frame.shape[:2], dtype=bool)
    blanked = np.where(keep[..., None], frame, 0).astype(np.uint8)
    return blanked[ymin:ymax, xmin:xmax]


def grey(frame: np.ndarray) -> np.ndarray:
    """Luma 0.299 R + 0.587 G + 0.114 B of an RGB frame, as floats."""
    f = frame.astype(np.float64)
    return f[..., 0] * 0.299 + f[..., 1] * 0.587 + f[..., 2] * 0.114


def window_area(region: np.ndarray) -> float:
    """Polygon area through boundary pixel centres of a filled region.

    Full 2 x 2 windows count 1 and windows with exactly three pixels count 1/2: an
    8 x 8 square has 49, a 9 x 9 square 64.
    """
    r = region.astype(np.int8)
    s = r[:-1, :-1] + r[1:, :-1] + r[:-1, 1:] + r[1:, 1:]
    return float((s == 4).sum() + 0.5 * (s == 3).sum())


def fill_holes(region: np.ndarray) -> np.ndarray:
    """``region`` with every pixel it encloses set, within its padded box."""
    ys, xs = np.nonzero(region)
    y0, y1, x0, x1 = ys.min(), ys.max() + 1, xs.min(), xs.max() + 1
    sub = region[y0:y1, x0:x1]
    if sub.all():
        return region
    padded = np.pad(sub, 1)
    holes, n = enclosed(padded)
    out = region.copy()
    if n:
        out[y0:y1, x0:x1] |= (holes > 0)[1:-1, 1:-1]
    return out


@dataclass
class Region:
    xmin: int
    ymin: int
    xmax: int
    ymax: int
    area: float
    filled: np.ndarray


def bright_regions(image: np.ndarray, level: int = GREY_LEVEL, min_area: float = MIN_AREA) -> list[Region]:
    """Filled 8-connected regions with grey above ``level`` and area above ``min_area``.

    Largest area first; ties by smaller ymin, then xmin.  Boxes are inclusive.
    """
    if image.size == 0:
        return []
    cand = grey(image) > level
    lab, n = label(cand, 8)
    out = []
    for i in range(1, n + 1):
        filled = fill_holes(lab == i)
        area = window_area(filled)
        if area > min_area:
            ys, xs = np.nonzero(filled)
            out.append(Region(int(xs.min()), int(ys.min()), int(xs.max()), int(ys.max()), area, filled))
    out.sort(key=lambda r: (-r.area, r.ymin, r.xmin))
    return out


def vessel_mask(image: np.ndarray) -> np.ndarray:
    """uint8 mask (0 or 255) of the kept bright regions, filled."""
    mask = np.zeros(image.shape[:2], dtype=bool)
    for r in bright_regions(image):
        mask |= r.filled
    return mask.astype(np.uint8) * 255


@lru_cache(maxsize=256)
def _axis_weights(src: int, dst: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scale = src / dst
    pos = (np.arange(dst) + 0.5) * scale - 0.5
    pos = np.clip(pos, 0, None)
    i0 = np.floor(pos).astype(np.int64)
    frac = pos - i0
    i0 = np.minimum(i0, src - 1)
    i1 = np.minimum(i0 + 1, src - 1)
    return i0, i1, frac


def _blend(img: np.ndarray, width: int, height: int) -> np.ndarray:
    """``img`` sampled bilinearly at ``width x height`` points, as bytes."""
    y0, y1, fy = _axis_weights(img.shape[0], height)
    x0, x1, fx = _axis_weights(img.shape[1], width)
    extra = (None,) * (img.ndim - 2)
    fy = fy[(slice(None), None) + extra]
    fx = fx[(None, slice(None)) + extra]
    # Each source row that is needed is widened once.
    needed, at = np.unique(np.concatenate([y0, y1]), return_inverse=True)
    rows = img[needed]
    across = rows[:, x0] * (1 - fx) + rows[:, x1] * fx
    out = across[at[:height]]
    out *= 1 - fy
    bottom = across[at[height:]]
    bottom *= fy
    out += bottom
    return np.clip(np.rint(out, out=out), 0, 255, out=out).astype(np.uint8)


def resize_bilinear(image: np.ndarray, width: int, height: int) -> np.ndarray:
    """Bilinear resize with half-pixel centres and edge clamping; uint8 in and out."""
    if image.size == 0:
        shape = (height, width) + image.shape[2:]
        return np.zeros(shape, dtype=np.uint8)
    return _blend(image.astype(np.float64), width, height)


def _gaussian_1d(sigma: float) -> np.ndarray:
    radius = max(1, int(4.0 * sigma + 0.5))
    x = np.arange(-radius, radius + 1)
    k = np.exp(-0.5 * (x / sigma) ** 2)
    return k / k.sum()


def _blur_axis(img: np.ndarray, sigma: float, axis: int) -> np.ndarray:
    if sigma <= 0:
        return img
    k = _gaussian_1d(sigma)
    r = len(k) // 2
    pad = [(0, 0)] * img.ndim
    pad[axis] = (r, r)
    p = np.pad(img, pad, mode="symmetric")
    out = np.zeros_like(img)
    n = img.shape[axis]
    for i, wgt in enumerate(k):
        sl = [slice(None)] * img.ndim
        sl[axis] = slice(i, i + n)
        out += wgt * p[tuple(sl)]
    return out


def resize_antialiased(image: np.ndarray, width: int, height: int) -> np.ndarray:
    """Reduction with a Gaussian pre-filter (sigma = (scale - 1) / 2 per axis), then bilinear."""
    if image.size == 0:
        return resize_bilinear(image, width, height)
    img = image.astype(np.float64)
    sy = max(0.0, (image.shape[0] / height - 1) / 2)
    sx = max(0.0, (image.shape[1] / width - 1) / 2)
    return _blend(_blur_axis(_blur_axis(img, sy, 0), sx, 1), width, height)


@lru_cache(maxsize=256)
def resize_weights(src: int, dst: int, antialias: bool) -> np.ndarray:
    """The matrix that resizes one axis from ``src`` to ``dst`` pixels."""
    lines = np.eye(src)
    if antialias:
        lines = _blur_axis(lines, max(0.0, (src / dst - 1) / 2), 0)
    i0, i1, frac = _axis_weights(src, dst)
    return lines[i0] * (1 - frac)[:, None] + lines[i1] * frac[:, None]


def resize_clip(clip: np.ndarray, size: int, antialias: bool = False, at_once: int = 64) -> np.ndarray:
    """All frames of ``[T, H, W, C]`` resized to ``size x size``, by two matrix products for ``at_once`` frames.

    Equal to resizing frame by frame, but for values that lie half-way between two bytes.
    """
    t, h, w, c = clip.shape
    out = np.zeros((t, size, size, c), np.uint8)
    if clip.size:
        down, across = resize_weights(h, size, antialias), resize_weights(w, size, antialias).T
        for start in range(0, t, at_once):
            planes = np.moveaxis(clip[start : start + at_once], 3, 1).astype(np.float64)
            out[start : start + at_once] = np.moveaxis(np.clip(np.rint(down @ planes @ across), 0, 255), 1, 3)
    return out
