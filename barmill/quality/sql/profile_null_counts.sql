-- uses: bar_profile
SELECT column_name, null_count FROM bar_profile
