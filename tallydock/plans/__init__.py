"""Batch jobs. Each takes a session and the folder of the input tables, and returns a DataFrame.

Jobs that write also take ``output_root``. Calling one again with the same root continues from
what is stored there; without a root it starts afresh in a new folder of the checkpoint directory.
"""
