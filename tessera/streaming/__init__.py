"""Structured Streaming jobs over landed files.

Each stream delivers the paths of files as they land (``maxFilesPerTrigger`` bounds a micro-batch);
the files are then read in ordinary splits and handed to ``foreachBatch``. A batch's writes go to new folders and become
visible in one manifest commit, and the staging load skips files it has already committed,
so a batch replayed after a stop adds nothing twice; the stream's own checkpoint makes sure
no landed file is skipped.
"""
