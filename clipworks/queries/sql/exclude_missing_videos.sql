SELECT row_no, video_id, split, gloss
FROM padded_manifest ANTI JOIN excluded_ids USING (video_id)
