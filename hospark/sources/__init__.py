"""Sources: the hospital tables, the mail archive and the audit-log envelope."""
