"""Reference SQL (DuckDB dialect) for note jobs whose result plain SQL can state,
used by the tests to check the Spark plans on the same tables."""

# Blank characters: space, tab, line feed, carriage return.
_BLANKS = "' ' || chr(9) || chr(10) || chr(13)"

NOTE_DELETE_BLANK_SQL = f"SELECT note_id, note FROM notes WHERE trim(note, {_BLANKS}) = ''"

NOTE_TRIM_TEXT_SQL = f"""
SELECT note_id, note AS old_note, trim(note, {_BLANKS}) AS new_note FROM notes
WHERE note IS DISTINCT FROM trim(note, {_BLANKS})
"""

NOTE_INSERT_IDENTITY_SQL = """
WITH paired AS (SELECT DISTINCT stmt_id, note_id FROM note_images WHERE image = 'deleted' AND note_id IS NOT NULL),
lone AS (SELECT a.* FROM note_images a WHERE a.image = 'inserted'
         AND NOT EXISTS (SELECT 1 FROM paired p WHERE p.stmt_id = a.stmt_id AND p.note_id = a.note_id))
SELECT stmt_id, row_seq,
       (SELECT max(note_id) FROM notes) + row_number() OVER (ORDER BY stmt_ts, stmt_id, row_seq) AS note_id,
       object_id, coalesce(created, stmt_ts) AS created
FROM lone
"""


def _first_merge(compare_created: bool) -> str:
    created = " OR p.created IS DISTINCT FROM n.created" if compare_created else ""
    return f"""
WITH img AS (SELECT * FROM note_images WHERE stmt_id = (SELECT min(stmt_id) FROM note_images WHERE stmt_kind = 'MERGE')),
b AS (SELECT * FROM img WHERE image = 'deleted' AND note_id IS NOT NULL),
a AS (SELECT * FROM img WHERE image = 'inserted'),
pairs AS (SELECT a.* FROM a JOIN b USING (note_id)),
lone_a AS (SELECT a.* FROM a WHERE a.note_id IS NULL OR a.note_id NOT IN (SELECT note_id FROM b)),
lone_b AS (SELECT b.* FROM b WHERE b.note_id NOT IN (SELECT note_id FROM a WHERE note_id IS NOT NULL))
SELECT n.note_id,
       CASE WHEN p.object_id IS DISTINCT FROM n.object_id OR p.column_id IS DISTINCT FROM n.column_id
              OR p.parent_note_id IS DISTINCT FROM n.parent_note_id OR p.note IS DISTINCT FROM n.note{created}
            THEN 'update' ELSE 'noop' END AS action,
       p.object_id, p.column_id, p.parent_note_id, p.note, n.created
FROM pairs p JOIN notes n USING (note_id)
UNION ALL
SELECT n.note_id, 'delete', n.object_id, n.column_id, n.parent_note_id, n.note, n.created FROM lone_b JOIN notes n USING (note_id)
UNION ALL
SELECT (SELECT max(note_id) FROM notes) + row_number() OVER (ORDER BY row_seq), 'insert',
       object_id, column_id, parent_note_id, note, coalesce(created, stmt_ts)
FROM lone_a
"""


NOTE_TRIGGER_APPLY_SQL = _first_merge(True)
NOTE_TRIGGER_APPLY_IGNORE_CREATED_SQL = _first_merge(False)
