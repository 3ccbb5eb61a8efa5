WITH RECURSIVE latest AS (
    SELECT * FROM category_nodes QUALIFY entry_id = max(entry_id) OVER (PARTITION BY feed, category_id)
), nodes AS (
    SELECT node.feed, node.category_id, parent.category_id AS parent_id, nullif(node.category_name, '') AS name
    FROM latest AS node
    LEFT JOIN latest AS parent ON parent.feed = node.feed AND parent.category_id = nullif(node.parent_category, '')
), rooted AS (
    SELECT feed, category_id, 0 AS depth, category_id AS root_id, coalesce(name, '') AS category_path
    FROM nodes WHERE parent_id IS NULL
    UNION ALL
    SELECT nodes.feed, nodes.category_id, depth + 1, root_id, concat_ws(' > ', nullif(category_path, ''), name)
    FROM nodes JOIN rooted ON rooted.feed = nodes.feed AND rooted.category_id = nodes.parent_id
)
SELECT feed, category_id, parent_id, depth, root_id, category_path,
    NOT EXISTS (FROM nodes AS child WHERE child.feed = node.feed AND child.parent_id = node.category_id) AS is_leaf
FROM nodes AS node LEFT JOIN rooted USING (feed, category_id)
