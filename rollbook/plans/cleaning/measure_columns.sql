-- The raw columns that hold a category's head count.
SELECT unnest([
    'inscritos', 'inscripciones_2018', 'admitidos', 'admisiones_2018', 'matriculados', 'matriculados_2018',
    'matriculados_primer_curso', 'primer_curso', 'primer_curso_2018', 'primer_curso_2019', 'graduados',
    'no_de_docentes', 'docentes', 'total'
]) AS column_name
