SELECT request_id, outcome, status, user_id FROM decisions JOIN statuses USING (outcome)
