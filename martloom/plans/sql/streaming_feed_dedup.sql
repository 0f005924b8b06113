{sources_union}
