"""Reusable, skew-resistant DataFrame operators. Task size stays bounded regardless of group size."""
