-- Writing the series as CSV and reading them back must change nothing.
SELECT * FROM union_revisions
