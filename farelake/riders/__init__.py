"""Card-level reports: engagement, lifetime usage, suspicious charges and travel companions."""
