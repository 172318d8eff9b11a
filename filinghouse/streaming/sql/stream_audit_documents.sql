SELECT * FROM ($publish_audit_counts)
