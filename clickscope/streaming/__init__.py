"""Continuous jobs with Structured Streaming.

Each job reads its table as a stream of arriving files, keeps its progress and
state in a checkpoint under the shared folder, and writes exactly-once to a
sink.  The ``run_*`` functions process every file that has arrived and stop
(an ``availableNow`` trigger), then return the job's result as it stands; run
on a schedule, each run resumes from the checkpoint and reads only new files.
"""
