"""The typed event table: loading, merging, maintenance and audits."""
