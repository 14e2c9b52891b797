WITH pieces AS (
    SELECT row_no, video_id,
           list_transform(string_split(trim(bbox, '[]'), ','), lambda piece:
               if(regexp_full_match(piece, ' *[+-]?[0-9]+ *'), try_cast(piece AS INT), NULL)) AS numbers
    FROM padded_manifest
), boxes AS (
    SELECT *, if(len(numbers) = 4 AND list_count(numbers) = 4, numbers, NULL) AS box FROM pieces
)
SELECT row_no, video_id, box IS NOT NULL AS ok, box[1] AS x1, box[2] AS y1, box[3] AS x2, box[4] AS y2,
       x2::BIGINT - x1 AS width, y2::BIGINT - y1 AS height
FROM boxes
