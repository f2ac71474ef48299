"""Dashboard reports over the stored series, and their publication as views."""
