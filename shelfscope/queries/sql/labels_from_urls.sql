WITH segmented AS (
    SELECT DISTINCT feed, url, regexp_extract_all(
        regexp_replace(regexp_extract(url, '^[^?#]*'), '^([A-Za-z][A-Za-z0-9+.-]*:)?//[^/]*', ''), '[^/]+') AS segments
    FROM url_worklist
), parted AS (
    SELECT feed, url, nullif(regexp_replace(segments[-1], '\.html$', ''), '') AS handle,
        segments[list_position(segments, 'collections') + 1:] AS below,
        below[:coalesce(list_position(below, 'products') - 1, len(below))] AS sections
    FROM segmented
)
SELECT feed, url, handle, nullif({{ segment_label(handle) }}, '') AS title,
    nullif(array_to_string([{{ segment_label(section) }} FOR section IN sections IF section <> 'all'], ' > '), '')
        AS category_path,
    {{ slug(category_path) }} AS category_slug
FROM parted
