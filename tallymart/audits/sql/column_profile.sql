-- One value for each column of a table.
{
    kind: typeof(any_value(COLUMNS(*))),
    total: count(*),
    filled: count(COLUMNS(*)),
    longest: max(length(COLUMNS(*)::VARCHAR))
}
