"""End-to-end job tests, validated against reference SQL, brute-force results or documented guarantees."""
