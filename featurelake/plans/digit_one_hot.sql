-- One-hot label vectors of every digit record.
SELECT record_id, label,
       CASE WHEN label IS NOT NULL
            THEN list_transform(range(10), lambda i: CASE WHEN i = label THEN 1 ELSE 0 END)::INTEGER[] END AS onehot
FROM digits
