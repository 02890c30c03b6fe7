"""Every job by name, for command-line runs and tests."""

from __future__ import annotations

from . import catalogue, evaluation, ingest, landed, logs, streams, training, videos

QUERIES = {
    "build_training_folds": training.build_training_folds,
    "reuse_balanced_snapshot": training.reuse_balanced_snapshot,
    "fold_summary": training.fold_summary,
    "assign_folds": training.assign_folds_report,
    "grouped_folds": training.grouped_training_folds,
    "exclude_bad_clips": training.exclude_bad_clips,
    "shuffle_epoch_order": training.shuffle_epoch_order,
    "select_training_cohorts": training.select_training_cohorts,
    "balance_cohorts_cyclic": training.balance_cohorts_cyclic,
    "cap_per_project": training.cap_per_project,
    "slice_catalogue_rows": training.slice_catalogue_rows,
    "holdout_split": training.holdout_split_catalogue,
    "load_training_manifest": catalogue.load_training_manifest,
    "attach_labels": catalogue.attach_labels,
    "quarantine_label_conflicts": catalogue.quarantine_label_conflicts,
    "filter_by_values": catalogue.filter_by_values,
    "filter_crowd_score_range": catalogue.filter_crowd_score_range,
    "confident_stalls": catalogue.confident_stalls,
    "short_clips": catalogue.short_clips,
    "clip_metadata_records": catalogue.clip_metadata_records,
    "cohort_funnel": catalogue.cohort_funnel,
    "first_values_per_project": catalogue.first_values_per_project,
    "num_frames_histogram": catalogue.num_frames_histogram,
    "crowd_score_histogram_by_label": catalogue.crowd_score_histogram_by_label,
    "stall_rate_by_project": catalogue.stall_rate_by_project,
    "crowd_label_agreement": catalogue.crowd_label_agreement,
    "assign_test_ids": catalogue.assign_test_ids,
    "assign_batches": catalogue.assign_batches,
    "asset_keys": catalogue.asset_keys,
    "one_hot_targets": catalogue.one_hot_targets,
    "combine_cohorts": catalogue.combine_cohorts,
    "write_partitioned_catalogue": catalogue.write_partitioned_catalogue,
    "resolve_training_log": logs.resolve_training_log,
    "epoch_summary": logs.epoch_summary,
    "running_loss": logs.running_loss,
    "improving_epochs": logs.improving_epochs,
    "learning_rate_schedule": logs.learning_rate_schedule,
    "mean_squared_error": evaluation.mean_squared_error,
    "binary_cross_entropy": evaluation.binary_cross_entropy,
    "categorical_cross_entropy": evaluation.categorical_cross_entropy,
    "focal_loss": evaluation.focal_loss,
    "accuracy": evaluation.accuracy,
    "threshold_curve": evaluation.threshold_curve,
    "best_run_report": evaluation.best_run_report,
    "decide_labels": evaluation.decide_labels,
    "align_predictions": evaluation.align_predictions,
    "write_submission_csv": evaluation.write_submission_csv,
    "first_predicted_stalls": evaluation.first_predicted_stalls,
    "validate_raw_videos": videos.validate_raw_videos,
    "probe_videos": videos.probe_videos,
    "sample_times": videos.sample_times,
    "extract_frames": videos.extract_frames,
    "detect_outline": videos.detect_outline,
    "crop_roi": videos.crop_roi,
    "segment_vessels": videos.segment_vessels,
    "vessel_regions": videos.vessel_regions,
    "resize_frames": videos.resize_frames,
    "stack_clips": videos.stack_clips,
    "clip_pixel_stats": videos.clip_pixel_stats,
    "scale_pixels": videos.scale_pixels,
    "fit_clip_length": videos.fit_clip_length,
    "relayout_clips": videos.relayout_clips,
    "build_colour_clips": videos.build_colour_clips,
    "build_mask_clips": videos.build_mask_clips,
    "prepare_model_inputs": videos.prepare_model_inputs,
    "frame_count_mismatch": videos.frame_count_mismatch,
    "clip_motion_profile": videos.clip_motion_profile,
    "ingest_flowing_clips": ingest.ingest_flowing_clips,
    "ingest_stalled_clips": ingest.ingest_stalled_clips,
    "ingest_test_clips": ingest.ingest_test_clips,
    "ingest_trial_clips": ingest.ingest_trial_clips,
    "reject_summary": ingest.reject_summary,
    "update_clip_store": ingest.update_clip_store,
    "fetch_cohort_videos": ingest.fetch_cohort_videos,
    "clip_store_roundtrip": ingest.clip_store_roundtrip,
    "load_balanced_samples": ingest.load_balanced_samples,
    "train_from_videos": landed.train_from_videos,
    "score_landed_test_videos": landed.score_landed_test_videos,
    "export_training_batches": landed.export_training_batches,
    "label_motion_disagreement": landed.label_motion_disagreement,
    "colour_model_inputs": landed.colour_model_inputs,
    "stream_landing_videos": streams.stream_landing_videos,
    "stall_labels_from_landing": streams.stall_labels_from_landing,
    "stream_epoch_summary": streams.stream_epoch_summary,
}
