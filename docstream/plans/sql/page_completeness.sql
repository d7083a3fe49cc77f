-- Missing, out-of-range and re-recognised pages and disagreeing totals per document.
WITH d AS (SELECT DISTINCT * FROM page_texts),
doc AS (SELECT split_source.record_id AS source_record_id, max(page_count) AS expected,
               count(DISTINCT page_count) AS page_count_values FROM d GROUP BY 1),
pg AS (SELECT split_source.record_id AS source_record_id, page_no, count(DISTINCT record_id) AS ids FROM d GROUP BY 1, 2),
c AS (
  SELECT doc.source_record_id,
         count(*) FILTER (WHERE page_no BETWEEN 1 AND expected) AS present,
         count(*) FILTER (WHERE page_no < 1 OR page_no > expected) AS out_of_range,
         count(*) FILTER (WHERE ids > 1) AS re_recognised
  FROM doc JOIN pg USING (source_record_id) GROUP BY 1)
SELECT doc.source_record_id, expected, page_count_values, present, expected - present AS missing, out_of_range,
       re_recognised, (expected - present = 0 AND out_of_range = 0 AND page_count_values = 1) AS ok
FROM doc JOIN c USING (source_record_id)
