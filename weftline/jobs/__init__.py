"""File-to-file jobs.

Every job validates its arguments and rejects existing output paths before reading any input, and
cleans up its intermediate tables on exit. Jobs that parse their input skip blank lines, and either
quarantine malformed lines or, in strict mode, fail on them.
"""
