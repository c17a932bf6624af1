"""attainlens: student engagement and attainment analytics on Spark.

The library turns a learning platform's page-event export and its course
database into per-enrolment features, keeps a daily snapshot that can be
rerun and repaired, trains an MLlib level classifier and publishes each
student's predicted attainment level.  Every step is a DataFrame
transformation; input and output live at the edges (``sources``).
"""

