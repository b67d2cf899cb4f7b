"""Business logic as lazy query plans: extract cleaning, reporting and current-state tables."""
