"""Worked jobs over the user, company and reading logs.

Every job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame.  Jobs whose purpose is to write (a
compacted log, a dead-letter topic, routed outputs) write to a fresh folder
under the session's checkpoint folder and return what they wrote, read back.
"""
