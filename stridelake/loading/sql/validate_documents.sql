SELECT response_id, account_id, activity_id, reject_reason, if(sound, NULL, substr(body, 1, 100)) AS excerpt
FROM judged_details
