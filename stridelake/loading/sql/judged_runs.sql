-- Each run, with whether its body holds a token and whether its sign-in is sound.
SELECT
    sync_runs.*,
    (json_type(text, '$.access_token') = 'VARCHAR') IS TRUE AS has_token,
    has_token AND (token_status BETWEEN 200 AND 299) IS TRUE AS signed_in
FROM sync_runs LEFT JOIN (FROM valid_json WHERE origin = 'sign_in') ON token_body = text
