SELECT row_no, gloss, code AS gloss_encode
FROM manifest_rows LEFT JOIN gloss_codes USING (gloss)
