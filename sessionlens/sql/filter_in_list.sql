-- Users whose profession is exactly teacher or nurse.
SELECT * FROM user_info WHERE professional IN ('teacher', 'nurse')
