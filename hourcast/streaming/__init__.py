"""Structured Streaming jobs that keep stored tables current as files arrive.

Every job takes a session, the folder of the input tables and `Settings`. Started again with the same
`data_dir`, it goes on where it stopped.
"""
