"""Load window planning and job orchestration across the lake's layers."""
