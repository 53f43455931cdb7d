"""Ready-to-run jobs and queries over a folder of tables, one function each.

Every function takes a session and the folder holding the tables
(``ad_messages``, ``silver_windows``, ``gold_users``, ``stream_progress``,
``job_runs`` and the shared ``events`` table) and returns a DataFrame. Jobs
that write tables put them in fresh folders under the cluster's checkpoint
folder and return what they wrote, read back.
"""
