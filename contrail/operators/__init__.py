"""DataFrame-to-DataFrame operators over legs and passengers.

Operators never create a session, change settings or collect rows; each
returns a lazy DataFrame that the caller runs or writes.
"""
