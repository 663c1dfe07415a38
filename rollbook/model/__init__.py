"""Domain model: raw categories, the star schema and the policy under study."""
