"""Read-only pipeline and fleet reports, implemented as DataFrame transformations."""
