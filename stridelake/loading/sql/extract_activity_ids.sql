SELECT run_id, pos, activity_id FROM listings WHERE is_answer AND page = 1 AND pos < 10
