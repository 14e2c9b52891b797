WITH tokens AS (
    SELECT file_no, line_no, line, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raws
    FROM file_lines
    WHERE kind = 'manifest' AND line_no > 0
), records AS (
    SELECT file_no, line_no, len(raws) = 9 AND array_to_string(raws, ',') = line AS ok,
           CASE WHEN ok THEN list_transform(
               raws, lambda raw: nullif(if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw), '')) END AS fields
    FROM tokens
), converted AS (
    SELECT *,
           list_transform(fields, lambda f: if(regexp_full_match(f, '[+-]?\d+'), try_cast(f AS INT), NULL)) AS ints,
           list_transform(fields, lambda f:
               if(regexp_full_match(f, ' *\[ *([+-]?\d+ *(, *[+-]?\d+ *)*)?\] *'), try_cast(f AS INT[]), NULL)) AS lists
    FROM records
)
SELECT file_no, line_no, ok, lpad(fields[1], greatest(5, length(fields[1]))::INT, '0') AS video_id,
       fields[2] AS subset, lists[3] AS action, ints[4] AS class_id, ints[5] AS start_frame, ints[6] AS end_frame,
       lists[7] AS bbox, fields[8] AS tensor_path,
       CASE lower(fields[9]) WHEN 'true' THEN true WHEN 'false' THEN false END AS file_exists
FROM converted
