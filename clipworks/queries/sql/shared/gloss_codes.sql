SELECT gloss, last(code ORDER BY first_line) AS code
FROM (
    SELECT code, last(gloss ORDER BY line_no) AS gloss, min(line_no) AS first_line
    FROM vocabulary
    WHERE code IS NOT NULL AND gloss IS NOT NULL
    GROUP BY code
)
GROUP BY gloss
