"""Ready-made analyses with default settings. Each takes a session and a folder of the input tables.

Those that store something do so in a new workspace in the session's shared folder. To keep the results, or to
change settings, call the jobs in ``postsignal.plans`` and ``postsignal.streaming`` or use the command line.
"""
