-- uses: placed_cells
SELECT huc, cell_row, cell_col, n_rows, n_cols, pos, COLUMNS('twi|local$|pluvial'),
       (inputs[1] * inputs[2])::FLOAT AS twi_geofloodindex_local,
       (inputs[1] * inputs[3])::FLOAT AS twi_finalelevationstream_local,
       (inputs[1] * inputs[4])::FLOAT AS twi_distancestream_local,
       (inputs[1] * inputs[5])::FLOAT AS twi_finalcontribarea_local,
       (inputs[1] * inputs[6])::FLOAT AS twi_geofloodindex_nonlocal,
       (inputs[1] * inputs[7])::FLOAT AS twi_finalelevationstream_nonlocal,
       (inputs[1] * inputs[8])::FLOAT AS twi_distancestream_nonlocal,
       (inputs[1] * inputs[9])::FLOAT AS twi_finalcontribarea_nonlocal,
       (inputs[2] * inputs[3])::FLOAT AS geofloodindex_local_finalelevationstream_local,
       (inputs[2] * inputs[4])::FLOAT AS geofloodindex_local_distancestream_local,
       (inputs[2] * inputs[5])::FLOAT AS geofloodindex_local_finalcontribarea_local,
       (inputs[2] * inputs[6])::FLOAT AS geofloodindex_local_geofloodindex_nonlocal,
       (inputs[2] * inputs[7])::FLOAT AS geofloodindex_local_finalelevationstream_nonlocal,
       (inputs[2] * inputs[8])::FLOAT AS geofloodindex_local_distancestream_nonlocal,
       (inputs[2] * inputs[9])::FLOAT AS geofloodindex_local_finalcontribarea_nonlocal,
       (inputs[3] * inputs[4])::FLOAT AS finalelevationstream_local_distancestream_local,
       (inputs[3] * inputs[5])::FLOAT AS finalelevationstream_local_finalcontribarea_local,
       (inputs[3] * inputs[6])::FLOAT AS finalelevationstream_local_geofloodindex_nonlocal,
       (inputs[3] * inputs[7])::FLOAT AS finalelevationstream_local_finalelevationstream_nonlocal,
       (inputs[3] * inputs[8])::FLOAT AS finalelevationstream_local_distancestream_nonlocal,
       (inputs[3] * inputs[9])::FLOAT AS finalelevationstream_local_finalcontribarea_nonlocal,
       (inputs[4] * inputs[5])::FLOAT AS distancestream_local_finalcontribarea_local,
       (inputs[4] * inputs[6])::FLOAT AS distancestream_local_geofloodindex_nonlocal,
       (inputs[4] * inputs[7])::FLOAT AS distancestream_local_finalelevationstream_nonlocal,
       (inputs[4] * inputs[8])::FLOAT AS distancestream_local_distancestream_nonlocal,
       (inputs[4] * inputs[9])::FLOAT AS distancestream_local_finalcontribarea_nonlocal,
       (inputs[5] * inputs[6])::FLOAT AS finalcontribarea_local_geofloodindex_nonlocal,
       (inputs[5] * inputs[7])::FLOAT AS finalcontribarea_local_finalelevationstream_nonlocal,
       (inputs[5] * inputs[8])::FLOAT AS finalcontribarea_local_distancestream_nonlocal,
       (inputs[5] * inputs[9])::FLOAT AS finalcontribarea_local_finalcontribarea_nonlocal,
       (inputs[6] * inputs[7])::FLOAT AS geofloodindex_nonlocal_finalelevationstream_nonlocal,
       (inputs[6] * inputs[8])::FLOAT AS geofloodindex_nonlocal_distancestream_nonlocal,
       (inputs[6] * inputs[9])::FLOAT AS geofloodindex_nonlocal_finalcontribarea_nonlocal,
       (inputs[7] * inputs[8])::FLOAT AS finalelevationstream_nonlocal_distancestream_nonlocal,
       (inputs[7] * inputs[9])::FLOAT AS finalelevationstream_nonlocal_finalcontribarea_nonlocal,
       (inputs[8] * inputs[9])::FLOAT AS distancestream_nonlocal_finalcontribarea_nonlocal,
       (inputs[1] * inputs[1])::FLOAT AS twi_2,
       (inputs[2] * inputs[2])::FLOAT AS geofloodindex_local_2,
       (inputs[3] * inputs[3])::FLOAT AS finalelevationstream_local_2,
       (inputs[4] * inputs[4])::FLOAT AS distancestream_local_2,
       (inputs[5] * inputs[5])::FLOAT AS finalcontribarea_local_2,
       (inputs[6] * inputs[6])::FLOAT AS geofloodindex_nonlocal_2,
       (inputs[7] * inputs[7])::FLOAT AS finalelevationstream_nonlocal_2,
       (inputs[8] * inputs[8])::FLOAT AS distancestream_nonlocal_2,
       (inputs[9] * inputs[9])::FLOAT AS finalcontribarea_nonlocal_2,
       list_count(inputs) = 0 AND heatmap_pluvial IS NULL AS is_buffer
FROM placed_cells
