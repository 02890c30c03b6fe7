-- Store key, tensor name, object key and landing path per clip.
SELECT vid_id,
       split_part(filename, '.', 1) AS stem,
       split_part(filename, '.', 1) || '.lzma' AS tensor_name,
       'train/' || filename AS object_key,
       'landing/train/' || filename AS landing_path
FROM video_meta
