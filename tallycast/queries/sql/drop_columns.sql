SELECT COLUMNS(lambda name: NOT ends_with(name, '_in_shelter')) FROM $build_features
