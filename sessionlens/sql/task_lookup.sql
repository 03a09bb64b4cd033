-- The row of task 1.
SELECT * FROM analysis_task WHERE task_id = 1
