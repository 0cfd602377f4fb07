"""End-to-end warehouse build jobs and checks that verify their idempotency."""
