-- Export status of every digit record: written, bad_label or bad_size.
SELECT record_id, subset,
       CASE WHEN coalesce(octet_length(image_raw) = height * width * depth, false) = false THEN 'bad_size'
            WHEN coalesce(label BETWEEN 0 AND 9, false) = false THEN 'bad_label'
            ELSE 'written' END AS status
FROM digits
