"""Load API responses into bronze rows: validate, list, fetch, parse and add load timestamps.

A *request* fetches one list page or one document within a run. It may be retried, and its *answer* is the final
response: the attempt with the highest ``response_id``. A response ingested twice appears as two identical rows.
A response is *valid* if its status is 2xx and its body is valid JSON of the expected type.
"""
