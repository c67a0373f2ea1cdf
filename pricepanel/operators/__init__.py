"""DataFrame -> DataFrame operators over price panels."""
