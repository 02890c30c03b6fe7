"""Plan checks: video bytes, frames and tensors never cross a shuffle or a broadcast."""

from __future__ import annotations

import pytest
from stallscope.plans import videos
from stallscope.plans.registry import QUERIES

# Float tensors by name; every binary-typed value (file bytes, frames, byte tensors and
# aggregation buffers that carry them) counts as wide by its type.
WIDE = {"values"}


def _nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.length()):
        yield from _nodes(children.apply(i))


def wide_exchanges(df) -> list[str]:
    """Shuffle and broadcast exchanges of ``df``'s physical plan whose rows carry a wide column."""
    plan = df._jdf.queryExecution().executedPlan()
    found = []
    for node in _nodes(plan):
        name = node.nodeName()
        if "Exchange" not in name:
            continue
        out = node.output()
        attrs = [out.apply(i) for i in range(out.length())]
        wide = sorted(a.name() for a in attrs if a.name() in WIDE or "binary" in a.dataType().simpleString())
        if wide:
            found.append(f"{name}: {wide}")
    return found


@pytest.fixture
def no_adaptive(spark):
    """Plans without adaptive execution, so every exchange is visible before running."""
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", old)


@pytest.mark.parametrize(
    "name",
    [
        "extract_frames", "detect_outline", "vessel_regions", "crop_roi", "clip_pixel_stats", "fit_clip_length",
        "relayout_clips", "build_mask_clips", "build_colour_clips", "prepare_model_inputs", "frame_count_mismatch",
        "probe_videos", "load_balanced_samples", "clip_store_roundtrip", "clip_motion_profile",
    ],
)
def test_video_jobs_never_move_wide_columns(spark, no_adaptive, odd, name):
    assert wide_exchanges(QUERIES[name](spark, odd)) == []


@pytest.mark.parametrize("name", ["load_balanced_samples", "clip_store_roundtrip"])
def test_stored_tensors_stay_in_place_in_joins_of_any_size(spark, no_adaptive, odd, name):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert wide_exchanges(QUERIES[name](spark, odd)) == []
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_generic_stacking_shuffles_frames_once_on_the_clip_key(spark, no_adaptive, odd):
    df = videos.stack_clips(spark, odd)
    assert len(wide_exchanges(df)) == 1
    plan = df._jdf.queryExecution().executedPlan().toString()
    keyed = [line for line in plan.splitlines() if "Exchange hashpartitioning(split" in line]
    assert len(keyed) == 1 and "filename" in keyed[0]


def _python_stages(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan()
    return [n.nodeName() for n in _nodes(plan) if any(k in n.nodeName() for k in ("Python", "Arrow", "Pandas"))]


@pytest.mark.parametrize(
    "name",
    [
        "attach_labels", "filter_by_values", "filter_crowd_score_range", "select_training_cohorts", "confident_stalls",
        "short_clips", "cohort_funnel", "first_values_per_project", "num_frames_histogram", "stall_rate_by_project",
        "crowd_label_agreement", "cap_per_project", "balance_cohorts_cyclic", "slice_catalogue_rows", "assign_batches",
        "combine_cohorts", "asset_keys", "one_hot_targets", "epoch_summary",
        "running_loss", "improving_epochs", "accuracy", "focal_loss", "decide_labels",
         "validate_raw_videos", "probe_videos", "sample_times",
        "extract_frames", "stack_clips", "fit_clip_length", "frame_count_mismatch",
    ],
)
def test_table_jobs_stay_in_the_jvm(spark, no_adaptive, odd, name):
    assert _python_stages(QUERIES[name](spark, odd)) == []
