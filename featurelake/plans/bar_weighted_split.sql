-- 60/20/20 split of every bar from a seeded md5 draw of (file_path, line_no), seed 42.
WITH drawn AS (
    SELECT file_path, line_no,
           ('0x' || substr(md5('42:' || file_path || ':' || line_no::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS u
    FROM bars
)
SELECT file_path, line_no,
       CASE WHEN u < 0.6 THEN 'train' WHEN u < 0.8 THEN 'validation' ELSE 'test' END AS split
FROM drawn
