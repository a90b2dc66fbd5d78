-- Accepted image records decoded to unsigned pixel values and an integer label.
SELECT record_id, label::INTEGER AS label,
       list_transform(regexp_extract_all(hex(image_raw), '..'), lambda h: ('0x' || h)::INTEGER) AS pixels
FROM digits
WHERE coalesce(octet_length(image_raw) = height * width * depth, false) AND coalesce(label BETWEEN 0 AND 9, false)
