"""Grade analytics on Spark: clean registrar exports, build training ratings,
cluster courses, predict grades with ALS and a random forest, recommend untaken
courses and report on students, courses and semesters.

Subpackages:
    functions  -- the grade scale and vector helpers as native column expressions
    sources    -- readers and writers for exports, requests, catalog and factors
    operators  -- DataFrame-to-DataFrame transformations
    plans      -- runnable jobs over a folder of tables
    streaming  -- file-stream jobs with checkpointed, exactly-once output
"""
