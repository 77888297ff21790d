-- Reads links(source, target), and searches breadth first from every source.
WITH RECURSIVE reached (source, target, depth) USING KEY (source, target) AS (
    SELECT DISTINCT source, target, 1 FROM links
    UNION ALL
    SELECT DISTINCT r.source, l.target, r.depth + 1
    FROM reached r
    JOIN links l ON l.source = r.target
    ANTI JOIN recurring.reached known ON known.source = r.source AND known.target = l.target
)
SELECT * FROM reached
