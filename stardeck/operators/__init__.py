"""DataFrame operators: merge, slowly changing dimensions, change capture,
sequences, audits and star-schema loaders."""
