-- Confusion counts of the bright-pixel stand-in prediction on valid test digits.
WITH valid AS (
    SELECT record_id, subset, label, regexp_extract_all(hex(image_raw), '..') AS px
    FROM digits
    WHERE height = 28 AND width = 28 AND depth = 1 AND octet_length(image_raw) = 784 AND label BETWEEN 0 AND 9
),
scored AS (
    SELECT label::INTEGER AS actual, (len(list_filter(px, lambda p: p >= '80')) % 10)::INTEGER AS predicted
    FROM valid WHERE subset = 'test'
), classes AS (SELECT range::INTEGER AS actual FROM range(10))
SELECT c.actual,
       count(*) FILTER (WHERE s.predicted = 0) AS pred_0,
       count(*) FILTER (WHERE s.predicted = 1) AS pred_1,
       count(*) FILTER (WHERE s.predicted = 2) AS pred_2,
       count(*) FILTER (WHERE s.predicted = 3) AS pred_3,
       count(*) FILTER (WHERE s.predicted = 4) AS pred_4,
       count(*) FILTER (WHERE s.predicted = 5) AS pred_5,
       count(*) FILTER (WHERE s.predicted = 6) AS pred_6,
       count(*) FILTER (WHERE s.predicted = 7) AS pred_7,
       count(*) FILTER (WHERE s.predicted = 8) AS pred_8,
       count(*) FILTER (WHERE s.predicted = 9) AS pred_9
FROM classes c LEFT JOIN scored s ON s.actual = c.actual
GROUP BY c.actual
