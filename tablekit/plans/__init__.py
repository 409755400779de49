"""Runnable jobs and reports.  Each function takes a session and the folder of its tables."""
