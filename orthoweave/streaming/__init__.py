"""Tables maintained incrementally with Structured Streaming.

Each job stores its table and checkpoint in a state folder. When restarted with the same folder, it
resumes from the checkpoint and reads only new files. The ``current_*`` functions read a table as of
its latest batch, and can be called from any application while the stream is running.
"""
