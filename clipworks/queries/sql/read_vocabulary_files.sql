SELECT file_no, line_no,
       len(fields) = 2 AND regexp_full_match(fields[1], '[0-9]{1,9}') AND fields[2] <> '' AS ok,
       CASE WHEN ok THEN try_cast(fields[1] AS INT) END AS code,
       CASE WHEN ok THEN fields[2] END AS gloss
FROM (SELECT *, string_split(line, chr(9)) AS fields FROM file_lines WHERE kind = 'vocabulary')
