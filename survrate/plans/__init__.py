"""End-to-end jobs.  Each job takes a session and the folder holding the
tables and returns the result DataFrame; jobs with an output step also write
it below the session's shared folder (see ``survrate.storage``)."""
