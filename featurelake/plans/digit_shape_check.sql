-- Per subset: rows, labelled rows, bad labels, byte-length range, bad sizes, consistency.
SELECT subset, count(*) AS "rows", count(label) AS labelled,
       count(*) FILTER (WHERE label NOT BETWEEN 0 AND 9) AS bad_label,
       min(octet_length(image_raw))::INTEGER AS min_bytes, max(octet_length(image_raw))::INTEGER AS max_bytes,
       count(*) FILTER (WHERE octet_length(image_raw) <> height * width * depth) AS bad_size,
       count(label) = count(*) AND count(*) FILTER (WHERE label NOT BETWEEN 0 AND 9) = 0
           AND count(*) FILTER (WHERE octet_length(image_raw) <> height * width * depth) = 0 AS consistent
FROM digits GROUP BY subset
