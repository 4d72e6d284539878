SELECT review_id, token_no, token FROM $review_tokens
