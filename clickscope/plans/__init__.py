"""Ready-made jobs: each takes a session and the folder holding the tables, returns a DataFrame.

The operators in :mod:`clickscope.operators` work on any DataFrame; the jobs
here wire them to the standard tables (``log_lines``, ``click_log``, ...) with
the usual parameters.  Jobs that write tables put them under the session's
shared folder (see :mod:`clickscope.session`) and return what they wrote.
"""
