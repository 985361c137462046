{judged_feed}
-- Every rejected row with the errors of the first rule that drops it.
SELECT source_file, row_idx, errors FROM judged WHERE len(errors) > 0
