-- Users aged 20 to 30 inclusive.
SELECT * FROM user_info WHERE age BETWEEN 20 AND 30
