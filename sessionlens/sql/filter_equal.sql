-- Users whose sex is exactly 'male'.
SELECT * FROM user_info WHERE sex = 'male'
