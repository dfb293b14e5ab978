"""The dashboard and the other monthly reports."""
