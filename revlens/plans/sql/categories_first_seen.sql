SELECT category, row_number() OVER (ORDER BY fa, ln, pos) AS first_seen FROM (
  SELECT category, arg_min(full_address, k) AS fa, arg_min(line_no, k) AS ln, arg_min(pos, k) AS pos FROM (
    SELECT category, full_address, line_no, pos, (full_address, line_no, pos) AS k FROM (
      SELECT full_address, line_no, unnest(tokens) AS category, generate_subscripts(tokens, 1) AS pos
      FROM (SELECT full_address, line_no, CASE WHEN length(categories) >= 6 THEN list_filter(string_split(substr(categories, 6, length(categories) - 6), ', '), lambda t: t <> '') END AS tokens FROM business
            WHERE contains(full_address, 'Palo Alto')) a
      WHERE len(tokens) > 0) b) c
  GROUP BY category) d
