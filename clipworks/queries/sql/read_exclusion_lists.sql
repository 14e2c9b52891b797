SELECT video_id, count(*) AS n_lines, count(DISTINCT file_no) AS n_files, min(sent_at) AS first_sent_at
FROM excluded_ids
GROUP BY video_id
